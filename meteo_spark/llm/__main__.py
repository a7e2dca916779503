"""Entry point for ``python -m meteo_spark.llm`` and ``spark-submit``."""

from meteo_spark.llm.cli import main

if __name__ == "__main__":
    main()
