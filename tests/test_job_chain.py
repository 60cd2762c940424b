"""Change jobs run one after another on the tables that earlier ones left."""

import decimal

from circulation import schemas
from circulation.jobs import changes


def _table(spark, folder, name, rows):
    fields = schemas.TABLES[name].fieldNames()
    data = [tuple(row.get(field) for field in fields) for row in rows]
    spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_deleted_newest_id_is_not_reused_by_the_next_job(spark, tmp_path):
    source = str(tmp_path / "tables")
    price = decimal.Decimal("1.00")
    _table(spark, source, "books",
           [{"id": i, "title": f"T{i}", "author": "A", "price": price} for i in (1, 2, 3)])
    _table(spark, source, "delete_requests", [{"seq": 1, "book_id": 3}])
    _table(spark, source, "book_requests",
           [{"seq": 2, "title": "New", "author": "B", "price": "2"}])
    deleted = changes.run_delete_books(spark, source, str(tmp_path / "deleted"))
    added = changes.run_add_books(spark, source, str(tmp_path / "added"), after=[deleted])
    again = changes.run_add_books(spark, source, str(tmp_path / "again"), after=[deleted, added])
    ids = [row.id for row in spark.read.parquet(f"{again}/books").orderBy("id").collect()]
    assert ids == [1, 2, 4, 5]
