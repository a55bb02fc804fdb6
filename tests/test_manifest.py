"""File manifests: added files are listed, a changed or vanished file means the log was rewritten."""

from feedlens.sources.manifest import list_files, new_files, read_manifest, save_manifest


def test_new_files_rules():
    recorded = {"a": (10, 1), "b": (20, 2)}
    assert new_files(recorded, [("a", 10, 1), ("b", 20, 2)]) == []
    assert new_files(recorded, [("a", 10, 1), ("b", 20, 2), ("c", 5, 3)]) == ["c"]
    assert new_files(recorded, [("a", 10, 1), ("b", 21, 2)]) is None
    assert new_files(recorded, [("a", 10, 1), ("b", 20, 9)]) is None
    assert new_files(recorded, [("a", 10, 1)]) is None
    assert new_files({}, [("a", 10, 1)]) == ["a"]


def test_listing_round_trip_skips_bookkeeping_files(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    spark.range(10).coalesce(1).write.parquet(folder)
    first = list_files(spark, folder)
    assert len(first) == 1 and all(not p.rsplit("/", 1)[-1].startswith(("_", ".")) for p, _, _ in first)
    spark.range(5).coalesce(1).write.mode("append").parquet(folder)
    second = list_files(spark, folder)
    manifest = str(tmp_path / "manifest")
    save_manifest(spark, {"t": first}, manifest)
    recorded = read_manifest(spark, manifest)
    assert new_files(recorded["t"], second) == sorted(set(p for p, _, _ in second) - set(p for p, _, _ in first))
    assert list_files(spark, str(tmp_path / "missing")) == []
    assert read_manifest(spark, str(tmp_path / "none")) is None
