"""The id map grows with new keys and never renumbers old ones."""

from __future__ import annotations
from fitserve.plans.id_maps import EXTEND_ENTITY_ID_MAP_SQL, extend_entity_id_map
from fitserve.plans.store import ModelStore
from tests.conftest import duck_for
from tests.helpers import assert_same, spark_rows


def test_extended_map_is_published_and_stays(spark, sf0001, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    extended = extend_entity_id_map(spark, sf0001, store)
    assert_same(extended, duck_for(sf0001), EXTEND_ENTITY_ID_MAP_SQL)
    assert store.latest_version("movie") == 1
    assert store.load_id_map("movie", 0).count() == extended.where("NOT added").count() < extended.count()

    first = spark_rows(store.load_id_map("movie", 1))
    again = extend_entity_id_map(spark, sf0001, store)
    assert again.where("added").count() == 0
    assert spark_rows(again.drop("added")) == first == spark_rows(store.load_id_map("movie", 1))
    assert store.load_factors("movie").users.count() == 0
