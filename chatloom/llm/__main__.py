"""Entry point for the corpus jobs: ``python -m chatloom.llm JOB DATA_DIR``."""

from chatloom.cli import main
from chatloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
