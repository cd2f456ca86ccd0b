import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

from hashmark import kernels

LOAD_WITHOUT_THE_PACKAGE = (
    "import pickle, sys; sys.modules['hashmark'] = None; pickle.load(sys.stdin.buffer)"
)


def test_kernels_unpickle_without_package_installed(tmp_path):
    modules = [
        import_module(f"{kernels.__name__}.{info.name}")
        for info in pkgutil.iter_modules(kernels.__path__)
    ]
    command = [sys.executable, "-c", LOAD_WITHOUT_THE_PACKAGE]
    subprocess.run(
        command, input=cloudpickle.dumps(modules), cwd=tmp_path, check=True, timeout=120
    )
