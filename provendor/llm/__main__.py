"""``python -m provendor.llm COMMAND``: run a corpus query on a data directory."""

from provendor.cli import main
from provendor.llm.queries import COMMANDS

if __name__ == "__main__":
    main(topics=COMMANDS)
