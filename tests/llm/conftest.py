import pytest

#: Names that the operators use inside; tables may have columns of that name.
CLASHING = ["key", "value", "size", "block", "_key", "_spans", "_size", "_taken", "rank", "component"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, ids counting up in tens, with further
    columns whose names the operators use themselves."""
    def make(texts, sources=None):
        rows = [(10 * i, t, (sources or ["a"] * len(texts))[i], *["x"] * len(CLASHING))
                for i, t in enumerate(texts)]
        columns = ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame(rows, f"doc_id long, text string, source string, {columns}").repartition(3)
    return make


#: Invented texts: NULL, empty, blank, short, repeated, beyond the basic plane, long.
ODD_TEXTS = [None, "", " \n\t", "one", "One  two\x0bthree four", "One  two\x0bthree four",
             "\U0001f600 café   naïve \U0001f600", "word " * 30000,
             " ".join(f"w{i % 977}" for i in range(20000))]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture()
def folder_of(scratch):
    """Writes DataFrames as the tables of a folder and returns its path."""
    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write
