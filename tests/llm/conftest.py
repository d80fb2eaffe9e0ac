import pytest

from tests.llm.corpora import make_documents_df


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
