"""Run the whole build, or one of its stages, from the command line or through spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from hashmark import settings
from hashmark.plans import report
from hashmark.plans.build import run_all
from hashmark.plans.features import build_features
from hashmark.plans.ingest import ingest, sources_in
from hashmark.plans.suite import report_on_suite, run_suite
from hashmark.plans.workspace import Workspace
from hashmark.session import build_session

_FEATURE_OPTIONS = (
    "min_plays",
    "valid_plays_only",
    "min_correlation",
    "max_features",
    "pregame_only",
)


def build_parser() -> argparse.ArgumentParser:
    output, source, features, stage = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stage.add_argument(
        "stage", choices=("ingest", "build-features", "predict", "evaluate")
    )
    output.add_argument(
        "--out", required=True, help="the folder in which the stages keep their files"
    )
    source.add_argument("--data", required=True, help="the folder of the input tables")
    source.add_argument("--seasons", type=int, nargs="+", default=settings.SEASONS)
    features.add_argument(
        "--min-plays",
        type=int,
        default=settings.MIN_PLAYS,
        help="least plays in a team-week",
    )
    features.add_argument(
        "--valid-plays-only",
        action="store_true",
        help="leave out kicks, penalties and the like",
    )
    features.add_argument(
        "--min-correlation", type=float, default=settings.MIN_CORRELATION
    )
    features.add_argument("--max-features", type=int, default=settings.MAX_FEATURES)
    features.add_argument(
        "--pregame-only",
        action="store_true",
        help="select only features known before kickoff",
    )

    parser = argparse.ArgumentParser(prog="hashmark", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "ingest", parents=[source, output], help="land raw plays and schedules"
    )
    commands.add_parser(
        "build-features", parents=[features, output], help="write the feature tables"
    )
    commands.add_parser(
        "predict", parents=[output], help="train, explain and evaluate the models"
    )
    commands.add_parser(
        "evaluate", parents=[output], help="write the performance report"
    )
    build_all = commands.add_parser(
        "build-all", parents=[source, features, output], help="run all four stages"
    )
    build_all.add_argument(
        "--start-over",
        action="store_true",
        help="do not resume a run that stopped early",
    )
    commands.add_parser(
        "superseded",
        parents=[output],
        help="list the folders that later runs have replaced",
    )
    commands.add_parser(
        "releases",
        parents=[stage, output],
        help="list a stage's releases; the last is current",
    )
    restore = commands.add_parser(
        "restore", parents=[stage, output], help="make an earlier release current again"
    )
    restore.add_argument("release", type=int, help="its number")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    try:
        print(_run(Workspace(build_session(), args.out), args))
    except (OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(workspace: Workspace, args: argparse.Namespace) -> str:
    options = {
        name: value for name, value in vars(args).items() if name in _FEATURE_OPTIONS
    }
    match args.command:
        case "ingest":
            return f"Landed the {ingest(workspace, sources_in(args.data), args.seasons)} source."
        case "build-features":
            return f"Wrote the features of {build_features(workspace, **options).count()} games."
        case "predict":
            return (
                f"Wrote {run_suite(workspace).filter('held_out').count()} predictions."
            )
        case "superseded":
            return "\n".join(workspace.superseded())
        case "releases":
            return "\n".join(
                f"{number} {folder}"
                for number, folder, _ in workspace.releases(args.stage).history()
            )
        case "restore":
            return f"The current tables are in {workspace.releases(args.stage).restore(args.release).folder}."
        case "evaluate":
            report_on_suite(workspace)
        case "build-all":
            run_all(
                workspace,
                sources_in(args.data),
                args.seasons,
                start_over=args.start_over,
                **options,
            )
    return f"Wrote {workspace.published(report.STAGE).reports(report.REPORT)}."
