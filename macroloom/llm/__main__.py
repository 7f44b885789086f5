"""CLI entry point: ``python -m macroloom.llm JOB --input FOLDER --output FOLDER``."""

from macroloom.cli import main
from macroloom.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
