"""Small document tables with the rows that break careless code."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, _id string, template int"

PROSE = ("the river bends past the old mill and the boats wait there for morning while gulls circle over "
         "the quiet harbour and somebody is singing far away about the long road home through the hills")


def documents(spark, rows):
    """``rows`` of ``(doc_id, text, source)``, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None, "x", "y", 7) for i, t, s in rows], DOCUMENTS)


def odd_rows():
    """Null, empty, blank, repeated and very long texts, and a row without an id."""
    return [(1, PROSE, "a"), (2, None, "a"), (3, "", None), (4, " \n\t ", "b"), (5, PROSE, "b"), (5, PROSE, "b"),
            (None, "a text without an id", "b"), (7, "word " * 60_000, "a"), (8, "x" * 200_000, "a"), (9, "ünï 日本 😀", "c")]
