"""Entry point for `python -m phraseshelf` and for spark-submit."""

from phraseshelf.cli import main

if __name__ == "__main__":
    main()
