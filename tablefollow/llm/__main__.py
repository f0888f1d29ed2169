"""Run one training-data job over a folder of Parquet tables, and write its result."""

import argparse

from tablefollow.llm.jobs import JOBS
from tablefollow.session import build_session
from tablefollow.workspace import removing_intermediates

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m tablefollow.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args()
    with removing_intermediates():
        JOBS[options.job](build_session(), options.data_dir).write.parquet(
            options.output
        )
