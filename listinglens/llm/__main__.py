"""Entry point for ``python -m listinglens.llm``, the CLI for the corpus queries."""

from listinglens.catalog import get_module_jobs
from listinglens.cli import main
from listinglens.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
