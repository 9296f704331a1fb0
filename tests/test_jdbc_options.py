"""JDBC pieces that need no database: connection options, secrets kept out of repr, derived tables."""

from lakeferry.sinks.jdbc import JdbcTarget
from lakeferry.sources.jdbc import JdbcTable
from lakeferry.spec import Endpoint, Mapping


def test_options_and_repr_keep_the_password_out_of_sight():
    # Made-up credentials for the test.
    db = JdbcTable("jdbc:mysql://db.example.invalid:3306", "reader", "not-a-real-secret", fetch_size=500)
    opts = db.options()
    assert opts["password"] == "not-a-real-secret" and opts["fetchsize"] == "500"
    assert opts["preferTimestampNTZ"] == "true"
    assert "not-a-real-secret" not in repr(db)
    assert "not-a-real-secret" not in repr(JdbcTarget(db, "app.users"))


def test_mapping_repr_has_no_password():
    row = {"mapping_id": 1, "source_db_type": "mysql", "source_db_url": "jdbc:mysql://h", "source_db_name": "app",
           "source_object_name": "users", "source_object_p_key": "transaction_id, id",
           "source_password": "made-up-secret", "target_db_type": "file_system",
           "target_db_url": "file:///lake/users|parquet", "target_db_name": "lake", "target_object_name": "users",
           "target_password": "made-up-secret-2", "cdc_type": "U", "cdc_column": "updated_at",
           "is_ever_success": 1, "partition_strategy": [{"column": "pt", "expression": "to_date(created_at)"}]}
    m = Mapping.from_row(row)
    assert "made-up-secret" not in repr(m)
    assert m.source.keys == ("transaction_id", "id")
    assert (m.target.url, m.target.fmt) == ("file:///lake/users", "parquet")
    assert m.partition_columns == ["pt"]
    assert sorted(m.secrets()) == ["made-up-secret", "made-up-secret-2"]
    assert Endpoint.parse("mysql", "jdbc:mysql://h|x", None, "t", None, None, None).fmt is None


def test_literals_follow_each_source(spark):
    from lakeferry.sources.catalog import CatalogByKind, EndpointCatalog, ParquetCatalog

    mysql = Endpoint("mysql", "jdbc:mysql://db.example.invalid", "app", "users")
    other = Endpoint("mysql", "jdbc:postgresql://db.example.invalid", "app", "users")
    files = Endpoint("file_system", "/drop/users.csv", None, "users", fmt="csv")
    catalog = EndpointCatalog(spark)
    assert [catalog.dialect_for(e) for e in (mysql, other, files)] == ["mysql", "standard", "spark"]
    routed = CatalogByKind(spark, databases=catalog, files=ParquetCatalog(spark, "/nowhere"))
    assert [routed.dialect_for(e) for e in (mysql, files)] == ["mysql", "spark"]
