"""CLI entry point for ``python -m quillvec`` and ``spark-submit``."""

from quillvec.cli import main

if __name__ == "__main__":
    main()
