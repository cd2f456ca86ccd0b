import pkgutil
import subprocess
import sys
from importlib import import_module

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from hashmark import llm
from hashmark.llm.batches import split_ranges_by_size
from hashmark.llm.packing import pack_ints, pack_words, unpack_ints, unpack_words
from hashmark.llm.words import TokenizedTexts
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\u00a0é😀", max_size=12), max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_split(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == [*map(split_words, texts)]
    assert (
        len(set(tokenized.hashes))
        == len(set(words))
        == len(set(zip(words, tokenized.hashes)))
    )


def test_ranges_are_balanced_by_bytes_and_isolate_oversized_items():
    ranges = split_ranges_by_size(np.array([4, 4, 0, 4, 50, 1, 9, 1]), 10)
    assert [(row_range.start, row_range.stop) for row_range in ranges] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
        (7, 8),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.lists(st.text().map(str.encode)))
def test_pack_unpack_round_trip(numbers, words):
    assert unpack_ints(pack_ints(numbers)).tolist() == numbers
    assert unpack_words(pack_words(words)) == words


def test_task_classes_unpickle_without_package_installed(tmp_path):
    modules = [
        import_module(f"{llm.__name__}.{info.name}")
        for info in pkgutil.iter_modules(llm.__path__)
    ]
    classes = [
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, type)
    ]
    script = "import pickle, sys; sys.modules['hashmark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(classes),
        cwd=tmp_path,
        check=True,
        timeout=99,
    )
