import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, spark_partition_id

from strandwork.llm import linking
from tests.support import make_dataframe, rows

# Executors cannot import this module, so pickle its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def same_payload(payloads):
    values = np.asarray(payloads)
    return lambda left, right: values[left][:, :, None] == values[right][:, None]


def test_splits_hot_bucket_across_tasks_without_emitting_row_per_pair(spark):
    bucket_size = 6000
    members_df = spark.range(bucket_size).selectExpr(
        "0L bucket", "id item", "2L copies", "id % 2 payload"
    )
    members_df = members_df.withColumn(
        "blocks", linking.compute_block_count(lit(bucket_size))
    )
    comparisons_df = linking.compare_members(members_df, same_payload)

    partition_sizes = [
        count
        for _, count in comparisons_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and sum(partition_sizes) <= bucket_size * -(
        -bucket_size // linking.BLOCK_ROWS
    )
    assert rows(
        linking.sum_links_per_item(comparisons_df).groupBy("links").count()
    ) == [(bucket_size - 2, bucket_size)]
    component_sizes_df = (
        linking.find_item_components(comparisons_df)
        .groupBy("component", col("item") % 2)
        .count()
    )
    assert rows(component_sizes_df, "count") == [(bucket_size // 2,)] * 2


def test_connecting_hot_bucket_skips_most_pairs_without_missing_links(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_counting_predicate(payloads):
        def is_similar(left, right):
            comparison_count.add(left.size * right.shape[1])
            return same_payload(payloads)(left, right)

        return is_similar

    bucket_size = 5000
    payload_expr = "if(id < 40, id div 2, 99)"
    columns = (
        "0L bucket",
        "100L blocks",
        "id item",
        "1L copies",
        f"{payload_expr} payload",
    )
    components_df = linking.connect_members(
        spark.range(bucket_size).selectExpr(*columns), make_counting_predicate
    )
    assert rows(components_df.groupBy("component").count(), "count") == [(2,)] * 20 + [
        (bucket_size - 40,)
    ]
    assert comparison_count.value < bucket_size**2 / 20


def test_deduplicates_buckets_with_identical_items(spark, without_broadcast):
    buckets = {
        1: [1, 2],
        2: [2, 1],
        3: [1, 2, 3],
        4: [3],
        5: [0, 3],
        6: [3, 1, 2],
        7: [2, 3],
    }
    entries = [(bucket, item) for bucket, items in buckets.items() for item in items]
    deduplicated_df = linking.deduplicate_buckets(
        make_dataframe(spark, "bucket long, item long", entries)
    )
    assert rows(deduplicated_df, "bucket", "item", "size") == sorted(
        (bucket, item, len(buckets[bucket]))
        for bucket, item in entries
        if bucket in (1, 3, 5, 7)
    )
