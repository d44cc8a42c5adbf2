"""Fixed-size uniform sampling that depends only on row values, not on row order or file layout."""

import random

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project, quoted
from halfspace.operators.ordering import RangePartitionedWindow

_NUM_BUCKETS = 4096


def sample_rows(df: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Sample ``n`` rows without replacement, numbered by ``draw_no``. Duplicate rows are separate candidates.

    Rows are logically ordered by hash bucket and then by value. The first pass counts rows per bucket, which is enough
    to sample ``n`` indices in that order. The second pass sorts only the few buckets containing those indices.
    """
    columns = [quoted(name) for name in df.columns]
    bucketed = with_column_exprs(
        df, _bucket=f"pmod(xxhash64({', '.join(columns)}), {_NUM_BUCKETS})"
    )
    bucket_ranges, total_rows = {}, 0
    for bucket, size in sorted(bucketed.groupBy("_bucket").count().collect()):
        bucket_ranges[bucket] = range(total_rows, total_rows + size)
        total_rows += size
    indices = random.Random(seed).sample(range(total_rows), min(n, total_rows))
    if not indices:
        return project(df.limit(0), "0 AS draw_no", *columns)

    bucket_offsets = [
        (bucket, index - span.start)
        for index in indices
        for bucket, span in bucket_ranges.items()
        if index in span
    ]
    candidates = bucketed.filter(
        f"_bucket IN ({', '.join(str(bucket) for bucket, _ in bucket_offsets)})"
    )
    value_counts = aggregate(candidates, ["_bucket", *columns], _copies="count(*)")
    cumulative_counts = (
        RangePartitionedWindow.of(value_counts, ["_bucket"], columns)
        .with_running_sums(_end="_copies")
        .rows()
    )
    predicates = ", ".join(
        f"_bucket = {bucket} AND {offset} BETWEEN _end - _copies AND _end - 1"
        for bucket, offset in bucket_offsets
    )
    sampled = cumulative_counts.selectExpr(
        "*", f"posexplode(array({predicates})) AS (_draw, _is_hit)"
    ).filter("_is_hit")
    return project(sampled, "_draw + 1 AS draw_no", *columns)
