"""Run every text job with the library on the driver's path only, simulating a cluster where it isn't installed."""

import sys
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path


def main(data_dir: str) -> None:
    sys.path.insert(0, str(Path(__file__).parents[2]))
    llm, session, pipeline = map(
        import_module, ("tallyhouse.llm", "tallyhouse.session", "corpus_pipeline")
    )
    spark = session.build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "3g"}
    )
    if (
        spark.sparkContext.range(1, numSlices=1)
        .map(lambda _: bool(find_spec("tallyhouse")))
        .first()
    ):
        sys.exit("the workers can import the library, so this proves nothing")

    def run_job(job):
        assert job(spark.newSession(), data_dir).collect()

    jobs = [pipeline.run, *(getattr(llm, name) for name in llm.__all__)]
    session.run_together(spark, *[partial(run_job, job) for job in jobs])


if __name__ == "__main__":
    main(sys.argv[1])
