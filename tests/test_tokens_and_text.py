from kestrel.functions.tokens import split_lines, split_tokens


def test_split_tokens_follows_java_split(spark):
    cases = [
        ("", [""]),
        ("  ", []),
        ("a b ", ["a", "b"]),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("a\tb", ["a\tb"]),
        ("Ka ka x", ["Ka", "ka x"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "value STRING")
    got = [r[0] for r in df.select(split_tokens("value")).collect()]
    assert got == [want for _, want in cases]


def test_split_lines_drops_only_the_final_newline(spark):
    df = spark.createDataFrame([("a\nb\n",), ("a\n\nb",), ("",), ("\n",), ("x\n\n",)], "t STRING")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [""], [""], ["x", ""]]
