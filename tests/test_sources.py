"""Tests for JSON Lines files, editions, keyed tables and scratch storage."""

import gzip
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support.tables import collect_tuples
from tillroll.exports.parsing import index_json_lines
from tillroll.sources import files
from tillroll.sources.editions import Editions
from tillroll.sources.json_lines import read_json_lines
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.scratch import materialize, materialized, get_shared_dir


@pytest.mark.parametrize("split_bytes", ["997", "128m"])
def test_line_numbers_are_independent_of_input_splits(
    spark, settings, tmp_path, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    rng = Random(0)
    lines = [
        "é" * rng.choice([0, 1, 20, 20, 20, 1200]) + str(n) * (n % 3)
        for n in range(100)
    ] + ["last"]
    contents = {
        "unix.json": "\n".join(lines).encode() + b"\n",
        "no end [1] 50%+.json": "\r\n".join(lines).encode(),
        "packed.json.gz": gzip.compress("\n".join(lines).encode()),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    lines_df = read_json_lines(spark, [str(tmp_path / name) for name in contents])
    assert sorted(collect_tuples(lines_df)) == [
        (f"file:{tmp_path / name}", *numbered_line)
        for name in sorted(contents)
        for numbered_line in enumerate(lines)
    ]


def test_read_json_lines_fails_if_split_settings_change_before_collect(
    spark, settings, tmp_path
):
    for name in "ab":
        (tmp_path / name).write_text("{}\n" * 10)
    lines_df = read_json_lines(spark, [str(tmp_path / name) for name in "ab"])
    settings({"spark.sql.files.minPartitionNum": "1"})
    with pytest.raises(Exception, match="split settings changed"):
        lines_df.collect()


def test_directory_of_part_files_is_indexed_as_one_file(spark, tmp_path):
    (tmp_path / "users.json").mkdir()
    for number in (2, 99999, 100000):
        (tmp_path / "users.json" / f"part-{number:05d}-x.txt").write_text(
            f'{{"_id":{{"$oid":"é{number}"}}}}\n\n'
        )
    assert sorted(
        collect_tuples(index_json_lines(spark, [str(tmp_path / "users.json")]))
    ) == [
        ("users", 0, 22, "é2"),
        ("users", 1, 0, None),
        ("users", 2, 26, "é99999"),
        ("users", 3, 0, None),
        ("users", 4, 27, "é100000"),
        ("users", 5, 0, None),
    ]


def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path):
    content = '\ufeff{"_id":{"$oid":"a"}}\n{"_id":{"$oid":"b"}}\n'.encode() * 2
    (tmp_path / "a b.json").write_bytes(content)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content))
    (tmp_path / "plain.json").write_bytes(content[3:])
    lines = [(0, 23, None), (1, 20, "b"), (2, 23, None), (3, 20, "b")]
    assert sorted(collect_tuples(index_json_lines(spark, [str(tmp_path)]))) == [
        *((entity, *line) for entity in ("a b", "packed") for line in lines),
        *(("plain", *line) for line in [(0, 20, "a"), *lines[1:]]),
    ]


def test_read_json_lines_fails_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_json_lines(spark, [str(tmp_path / "absent.json")])


def test_each_table_is_read_from_its_latest_committed_edition(spark, output_dir):
    output = Editions(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        output.read("a")
    output.publish_tables({"a": spark.range(1), "b": spark.range(2)})
    output.publish_tables({"a": spark.range(3)})
    with pytest.raises(ZeroDivisionError), output.publish() as edition:
        edition.write("b", spark.range(4))
        raise ZeroDivisionError
    assert (output.read("a").count(), output.read("b").count()) == (3, 2)
    assert output.read_appended("a", "id bigint").count() == 1 + 3


def test_publish_once_is_idempotent_with_special_characters_in_label_and_path(
    spark, tmp_path
):
    output = Editions(spark, str(tmp_path / "out [1] {a}"))
    for row_count in (1, 2):
        published = output.publish_once(
            "daily/2024-12-05T00:00+00:00",
            lambda edition: edition.write("t", spark.range(row_count)),
        )
        assert published.read("t").count() == 1


def test_keyed_table_upserts_match_dict_semantics_across_compactions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.keyed_table.MIN_CHANGE_BYTES", 1)
    table = KeyedTable(
        "t", "key int, value int", ("key",), ("key",), visible="value > 0"
    )
    output, rng, expected_state = Editions(spark, output_dir), Random(0), {}
    for _ in range(8):
        update = {
            key: rng.choice([[0], [1], [2, 3]])
            for key in rng.sample(["NULL", 1, 2, 3], 2)
        }
        values = ", ".join(
            f"(int({key}), {n})" for key, group in update.items() for n in group
        )
        with output.publish() as edition:
            table.upsert(
                output, edition, spark.sql(f"VALUES {values} AS t(key, value)")
            )
        expected_state |= update
        actual = sorted(
            collect_tuples(
                table.read(output).selectExpr("nvl(string(key), 'NULL')", "value")
            )
        )
        assert actual == sorted(
            (str(key), n) for key, group in expected_state.items() for n in group if n
        )
    assert len(list(output.holding("t"))) > 1
    assert len(list(output.holding("t.changes"))) > 1


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    (file_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(file_path.removeprefix("file:")).is_relative_to(shared_dir)


def test_materialized_function_cleans_up_only_its_own_intermediates(spark, tmp_path):
    @materialized
    def duplicate_rows(df):
        intermediates.append(materialize(df.union(df)))
        return intermediates[0]

    intermediates = []
    input_df = materialize(spark.range(3))
    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert not any(files.exists(spark, path) for path in intermediates[0].inputFiles())
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
