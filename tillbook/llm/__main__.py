"""Entry point for `python -m tillbook.llm`, which exposes each corpus query as a subcommand."""

from tillbook.cli import main, get_public_functions
from tillbook.llm import queries

if __name__ == "__main__":
    main(commands=get_public_functions(queries))
