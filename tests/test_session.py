"""Session sizing."""

from casework.session import recommended_conf


def test_partitions_grow_with_input_and_cores():
    small = recommended_conf(total_cores=8, input_bytes=10 * 1024**2)
    big = recommended_conf(total_cores=8000, input_bytes=100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
