import corpus_pipeline
from starsieve.llm.queries import BYTE_TOKENIZER
from tests.llm.support import make_dataframe, make_sentence, token_ids

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def count_packed_tokens(spark, data_dir, rows: list[tuple]) -> dict:
    documents = make_dataframe(
        spark, [(*row, None, "made-up", None) for row in rows], COLUMNS
    )
    documents.write.parquet(str(data_dir / "documents.parquet"))
    return dict(
        corpus_pipeline.run(spark, str(data_dir))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, long_text, duplicate_text, null_id_text = (
        make_sentence(seed, 200) for seed in range(5)
    )
    words = long_text.split()
    long_text = f"{' '.join(words[:100])}. {' '.join(words[100:])}"
    rows = [
        (1, f"Home | Shop | Contact\n{first}"),
        (2, "Too short."),
        (3, None),
        (4, f"Oh {first}\n{second}"),
        (5, first),
        (6, long_text),
        (7, long_text.replace(". ", ".\n")),
        *[(8, duplicate_text)] * 2,
        (None, null_id_text),
    ]
    retained_texts = {
        1: first,
        4: second,
        6: long_text,
        8: duplicate_text,
        None: null_id_text,
    }
    expected = {
        i: len(token_ids(BYTE_TOKENIZER, text)) + 1
        for i, text in retained_texts.items()
    }
    assert count_packed_tokens(spark, tmp_path, rows) == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert count_packed_tokens(spark, tmp_path, []) == {}
