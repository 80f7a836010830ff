"""Run one corpus job from the command line and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from farelens.llm import queries
from farelens.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelens.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder that holds the corpus tables",
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result, as Parquet"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                help="new folder for the files that the job writes",
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    job(build_session(), **options).write.parquet(save_path)


if __name__ == "__main__":
    main()
