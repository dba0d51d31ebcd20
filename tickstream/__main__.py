"""Entry point for ``python -m tickstream`` and ``spark-submit``."""

from tickstream.cli import main

if __name__ == "__main__":
    main()
