"""End-to-end laws: a clean load validates as PASS; results do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidemark.operators.load import load
from tidemark.operators.store import TargetTable
from tidemark.operators.validate import validate
from tidemark.operators.mapping import apply_mapping
from tidemark.plans.spec import Direct, Mapping, TargetColumn, TargetContract, ValueMap
from tidemark.session import new_workspace

CONTRACT = TargetContract("t", (
    TargetColumn("id", T.LongType(), generated=True),
    TargetColumn("ref", T.StringType(), 12),
    TargetColumn("kind", T.StringType(), 1),
    TargetColumn("qty", T.DecimalType(20, 4)),
))
SPEC = Mapping("refs_to_t", "s", "t", (
    Direct("ref", "ref"), ValueMap("kind", "kind", (("BUY", "B"), ("SELL", "S"))), Direct("qty", "qty"),
), key=("ref",))
SCHEMA = "_src_file string, _src_row long, ref string, kind string, qty string"

refs = st.sampled_from(["R1", "R2", " r3 ", None, "R1 "])
kinds = st.sampled_from(["buy", " SELL", "Buy", None])
qtys = st.sampled_from(["1", "1.50", "-2e1", " 7 ", None, "0.00005"])
rows = st.lists(st.tuples(refs, kinds, qtys), min_size=0, max_size=10)


@settings(max_examples=6, deadline=None)
@given(rows)
def test_a_clean_load_validates(spark, data):
    ws = new_workspace(spark, "test-law")
    target = TargetTable(spark, f"{ws}/t", CONTRACT)
    target.create_empty()
    stage = spark.createDataFrame([("f", i + 1, *r) for i, r in enumerate(data)], SCHEMA)
    result = load(spark, stage, SPEC, CONTRACT, {}, target, ws)
    assert result.status == "PASS" and result.loaded_rows == len(data)
    summary = validate(apply_mapping(stage, SPEC, CONTRACT), target.read(), SPEC, CONTRACT,
                       ("kind", "qty")).summary.first()
    assert summary.status == "PASS"
    assert (summary.expected_rows, summary.actual_rows, summary.matched) == (len(data),) * 3


def test_diff_does_not_depend_on_partitioning(spark):
    data = [("f", i, f"R{i % 7}" if i % 11 else None, "buy" if i % 3 else "sell", str(i % 5)) for i in range(400)]
    stage = spark.createDataFrame(data, SCHEMA)
    target = spark.createDataFrame(
        [(i, f"R{i % 7}" if i % 13 else None, "B" if i % 2 else "S", i % 5) for i in range(380)],
        "id long, ref string, kind string, qty long").selectExpr("id", "ref", "kind", "cast(qty as decimal(20,4)) qty")
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            v = validate(apply_mapping(stage.repartition(int(partitions)), SPEC, CONTRACT), target, SPEC, CONTRACT,
                         ("kind", "qty"))
            results.append((v.summary.first().asDict(), sorted(tuple(r) for r in v.mismatches().collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
