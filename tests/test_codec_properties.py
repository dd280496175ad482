from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from digestline import schemas
from digestline.functions.codec import decode_body, encode_body

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
ROW = st.tuples(TEXT, TEXT, TEXT, TEXT, TEXT)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_encode_then_decode_returns_the_row(spark, rows):
    df = spark.createDataFrame(rows, schemas.TOUCHPOINT_BODY)
    enc = df.select(F.encode(encode_body(*schemas.TOUCHPOINT_BODY_FIELDS), "UTF-8").alias("value"))
    back = enc.select(decode_body(F.col("value"), schemas.TOUCHPOINT_BODY).alias("b")).select("b.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
