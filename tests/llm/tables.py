"""Small tables for the tests; all texts are made up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full = [(*r, None, None)[:4] for r in rows]
    return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in full], DOCUMENTS)


def prose(random, words, vocabulary="abcdefghijklmnop", length=4):
    """Random words separated by spaces."""
    return " ".join("".join(random.choices(vocabulary, k=length)) for _ in range(words))


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
