"""The corpus queries as commands: ``python -m coachyard.llm QUERY CORPUS [--save FOLDER]``."""

from coachyard.cli import main
from coachyard.llm import queries
from coachyard.registry import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
