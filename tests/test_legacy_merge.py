"""The merged table built from old CSV exports, on records made up for the test."""

from reelkit.plans.ingest import legacy_features, merge_legacy_exports


def test_exports_merge_into_one_table(spark, tmp_path):
    post = "{'id': 1, 'title': 'a', 'view_count': %s, 'upvoted': True, 'category': {'id': 7, 'name': 'c', 'count': '3'}}"
    rows = [("view.csv", post % "'12.5'"), ("liked.csv", post % "12.5"), ("liked.csv", post % "12.5"), ("rating.csv", post % "'many'"),
            ("view.csv", "{'id': 'x', 'title': 'no id', 'share_count': True}"), ("view.csv", "{'id': 1, 'tit"),
            ("get_all.csv", "{'id': 1, 'first_name': 'Ann', 'share_count': 4}"), ("get_all.csv", "{'id': 1, 'first_name': 'Bob'}"),
            ("get_all.csv", "{'id': None, 'bio': 'lost'}"), ("get_all.csv", "{'id': 9, 'role': 'user'}"), ("get_all.csv", None)]
    spark.createDataFrame([(i, *row, "ok", None, 1, 10, 10) for i, row in enumerate(rows)],
                          "row_id long, source_file string, payload string, status string, message string, page long, page_size long, "
                          "max_page_size long").write.parquet(str(tmp_path / "legacy_rows.parquet"))
    merged = merge_legacy_exports(spark, str(tmp_path))
    found = {(r.id, r.title, r.view_count, r.category_count, r.in_view, r.in_like, r.in_rating, r.first_name, r.bio, r.role,
              r.share_count_post, r.share_count_user) for r in merged.collect()}
    assert found == {
        (1, "a", 12.5, 3.0, True, True, False, "Ann", None, None, None, 4.0), (1, "a", 12.5, 3.0, True, True, False, "Bob", None, None, None, None),
        (1, "a", None, 3.0, False, False, True, "Ann", None, None, None, 4.0), (1, "a", None, 3.0, False, False, True, "Bob", None, None, None, None),
        (None, "no id", None, None, True, False, False, None, "lost", None, None, None),
        (9, None, None, None, False, False, False, None, None, "user", None, None)}
    assert merged.count() == len(found)


def test_all_exports_merge(spark, sf0001):
    merged = merge_legacy_exports(spark, sf0001)
    assert merged.count() > 0 and dict(merged.dtypes)["view_count"] == "double"


def test_features_of_exports_read_missing_spellings_as_missing(spark, tmp_path):
    rows = [("view.csv", "{'id': 1, 'title': 'NA', 'username': 'null', 'view_count': '2', 'comment_count': -1, "
                         "'category': {'name': 'a', 'description': 'b'}}"),
            ("view.csv", "{'id': 2, 'title': ' NA', 'username': 'Null', 'upvote_count': 'many', 'category': {'name': ''}}"),
            ("get_all.csv", "{'id': 2, 'bio': 'two\\nlines', 'share_count': 4}")]
    spark.createDataFrame([(i, *row, "ok", None, 1, 10, 10) for i, row in enumerate(rows)],
                          "row_id long, source_file string, payload string, status string, message string, page long, page_size long, "
                          "max_page_size long").write.parquet(str(tmp_path / "legacy_rows.parquet"))
    assert {tuple(r) for r in legacy_features(spark, str(tmp_path)).collect()} == {
        (1, None, None, 1.0, "nan nan a b"), (2, "Null", " NA", 4.0, " NA two\nlines nan nan")}
