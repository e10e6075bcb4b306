"""Small made-up documents with odd rows, for the tests of all corpus operators."""

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly judge my vow of silence near the old mill"

#: (doc_id, text): nulls, empty and blank texts, repeated rows, ties, one very long text and one very long word.
ODD = [
    (5, PROSE), (3, PROSE), (3, PROSE), (None, PROSE), (8, PROSE.replace(" ", " \n\t")), (9, PROSE + " and more"),
    (1, None), (2, ""), (4, " \t "), (6, "x"), (7, "X"), (None, None), (10, "é Ü 日本 𝒳 " * 3),
    (11, "w" * 5000), (12, " ".join(f"word{i % 997}" for i in range(20000))),
]


def documents(spark, rows=ODD):
    """Rows as a table whose further columns have names that operators might use themselves."""
    clashes = "row string, n long, size long, node long, shard int, rank long, units int, length long, label int"
    return spark.createDataFrame([(*r, "x", *[0] * 8) for r in rows], f"doc_id long, text string, {clashes}")
