"""Entry point for ``python -m meteo_spark`` and ``spark-submit``."""

from meteo_spark.cli import main

if __name__ == "__main__":
    main()
