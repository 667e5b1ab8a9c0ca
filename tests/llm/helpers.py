"""Small tables shared by the tests of corpus operators."""


def vectors_table(spark, vectors):
    """Vectors numbered from 0, beside columns whose names operators use inside."""
    rows = [(i, v, "a", 1.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, x string, found double").repartition(3)
