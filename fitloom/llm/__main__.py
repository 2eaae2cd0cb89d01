"""Command-line entry point for the corpus jobs: `python -m fitloom.llm JOB --data FOLDER --output FOLDER`."""

from fitloom.__main__ import run
from fitloom.llm import jobs

if __name__ == "__main__":
    print(run(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
