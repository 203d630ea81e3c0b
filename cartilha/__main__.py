"""Entry point for ``python -m cartilha`` and for ``spark-submit``."""

from cartilha.cli import main

if __name__ == "__main__":
    main()
