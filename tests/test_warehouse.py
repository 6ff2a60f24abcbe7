"""The warehouse reader's argument checks (reading needs a reachable database)."""

import pytest

from fleetindex.sources.warehouse import read_warehouse


@pytest.mark.parametrize("table,query", [(None, None), ("trips", "SELECT 1")])
def test_reader_takes_exactly_one_of_table_or_query(spark, table, query):
    with pytest.raises(ValueError):
        read_warehouse(spark, "jdbc:none://unused", table=table, query=query)
