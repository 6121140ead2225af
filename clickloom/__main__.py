"""Entry point for ``python -m clickloom``."""

from clickloom.cli import main

if __name__ == "__main__":
    main()
