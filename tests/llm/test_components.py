"""Connected components of small made-up graphs."""

import os

import pyarrow as pa

from marketlens.llm.components import components


def test_links_may_turn_round_when_evaluated_again(spark, scratch):
    def link(batches):
        for _ in batches:
            try:
                os.close(os.open(os.path.join(scratch, "evaluated"), os.O_CREAT | os.O_EXCL))
                ends = [1], [2]
            except FileExistsError:
                ends = [2], [1]
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

    links = spark.range(1, numPartitions=1).mapInArrow(link, "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(1, 1), (2, 1)}
