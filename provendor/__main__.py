"""The entry point for ``python -m provendor`` and ``spark-submit``."""

from provendor.cli import main

if __name__ == "__main__":
    main()
