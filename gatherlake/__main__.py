"""Entry point for ``python -m gatherlake`` and ``spark-submit``."""

from gatherlake.cli import main

if __name__ == "__main__":
    main()
