"""CLI that runs one corpus job on a directory of tables and writes the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from liftframe.llm.jobs import JOBS
from liftframe.session import create_session

_JOB_OPTIONS = {
    "model_file": "SentencePiece model; by default the one in TOKENIZER_DIR",
    "license_dir": "folder of further license texts, each named <license>.txt",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="liftframe.llm",
        description="\n".join(
            f"{name}: {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("input", help="folder of the Parquet tables")
    parser.add_argument(
        "output", help="folder for the result, which must not exist yet"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    for name, help_text in _JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name))
    }
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        parser.error(f"{args.job} takes no {' and no '.join(unsupported)}")
    job(create_session(args.master), args.input, **job_kwargs).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
