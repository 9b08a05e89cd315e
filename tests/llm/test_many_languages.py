"""Language identification with more languages than a byte can number."""

from retail_kpi.llm import language


def test_hundreds_of_languages(spark):
    """Made-up languages of one word each."""
    word = lambda i: "".join(chr(97 + (i // 26 ** k * 7 + k) % 26) for k in range(3)) + chr(0x430 + i % 32) + chr(97 + i % 26)
    rows = [(i, " ".join([word(i)] * 20), f"l{i:03}") for i in range(300)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.label_texts([text for _, text, _ in rows] + [word(299) + " " + word(299), "1"], model)
    assert [f["lang"] for f in found] == [lang for _, _, lang in rows] + ["l299", language.UNDETERMINED]
