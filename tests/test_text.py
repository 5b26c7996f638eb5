import pytest
from pricewise.models.sequences import SequenceEncoder, SequenceEncoderModel
from pricewise.plans import text as X
from tests.oracle import assert_matches_sql

ORACLE_CASES = [
    (X.normalized_descriptions, X.NORMALIZED_DESCRIPTIONS_SQL),
    (X.descriptions_without_stopwords, X.DESCRIPTIONS_WITHOUT_STOPWORDS_SQL),
    (X.lemmatized_descriptions, X.LEMMATIZED_DESCRIPTIONS_SQL),
    (X.description_vocabulary, X.DESCRIPTION_VOCABULARY_SQL),
    (X.cleaned_descriptions, X.CLEANED_DESCRIPTIONS_SQL),
    (X.description_sequences, X.DESCRIPTION_SEQUENCES_SQL),
    (X.cleaned_description_sequences, X.CLEANED_DESCRIPTION_SEQUENCES_SQL),
]
IDS = [q.__name__ for q, _ in ORACLE_CASES]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_sequence_encoder_survives_saving_and_ignores_new_texts(spark, scratch):
    schema = "id long, t string"
    train = spark.createDataFrame([(1, "x y y z"), (2, "y x x_q w")], schema)
    encoder = SequenceEncoder(inputCol="t", outputCol="codes", keyCols=["id"], lowRank=1, highRank=3, length=4)
    encoder.fit(train).write().save(f"{scratch}/encoder")
    model = SequenceEncoderModel.load(f"{scratch}/encoder")
    new = spark.createDataFrame([(1, "y new x"), (2, None), (3, "new new new")], schema)
    # Counts: x 3 (one of them in x_q), y 3; then z, first of the words seen once.
    assert {r.id: r.codes for r in model.transform(new).collect()} == {1: [0, 0, 2, 1], 2: [0] * 4, 3: [0] * 4}
    assert model.transform(new.limit(0)).count() == 0
