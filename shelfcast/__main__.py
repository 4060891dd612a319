"""Entry point for ``python -m shelfcast``, also used as the application file for ``spark-submit``."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()
