"""Run the corpus jobs with `python -m tallyworks.llm`."""

from tallyworks.catalog import get_module_jobs
from tallyworks.cli import main
from tallyworks.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
