"""Run one corpus job on a folder of tables and write the result to a new folder."""

import argparse
from collections.abc import Sequence

from acoledger.llm.queries import JOBS
from acoledger.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="acoledger.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of those listed below"
    )
    parser.add_argument("--input", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the rows")
    args = parser.parse_args(argv)
    JOBS[args.job](start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
