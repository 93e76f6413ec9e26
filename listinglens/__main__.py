"""Entry point for ``python -m listinglens`` and ``spark-submit``."""

from listinglens.cli import main

if __name__ == "__main__":
    main()
