"""Files as they are delivered: what their fields hold, and what loads keep."""

from starloom import sources
from starloom.plans import films, music
from starloom.session import new_work_dir


def test_types_of_text_columns(spark):
    folder = new_work_dir(spark, "types")
    lines = ["whole\tbig\tnumber\tmixed\tempty\tnone\tquoted", '1\t9223372036854775808\t1\t12\t\t\\N\t"a', '-2\t1\t2.50\tDrama\t5\t\\N\tb"', "1\t\\N\t-3\t12\t5\t\\N\t c"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    got = {r.column_name: tuple(r)[2:] for r in films.delivered_column_types(spark, {"t": folder}).collect()}
    assert got == {
        "whole": (0, 2, 0, "bigint"), "big": (1, 2, 0, "double"), "number": (0, 3, 0, "double"), "mixed": (0, 2, 1, "string"),
        "empty": (0, 2, 1, "string"), "none": (3, 0, 0, "string"), "quoted": (0, 3, 3, "string"),
    }


def test_late_earlier_play_leaves_known_names(spark):
    row = lambda file, ts, first, level, user="u": (file, user, ts, 1, ts, "NextSong", first, "L", None, level)
    data = [row("1", 50, "Ada", "free"), row("2", 10, "Old", "paid"), row("2", 60, "New", "paid"), row("3", 20, None, "free"), row("3", 5, None, "free", "v"), row("3", 6, "V", "free", "v")]
    events = spark.createDataFrame(data, "file_name string, userId string, ts long, sessionId long, itemInSession long, page string, firstName string, lastName string, gender string, level string")
    got = music.upsert_users_by_batch(spark, events, "file_name", new_work_dir(spark, "late"))
    assert {tuple(r) for r in got.collect()} == {("u", "Ada", "L", None, "paid"), ("v", None, "L", None, "free")}


def test_one_csv_file_is_read_by_many_tasks_unless_fields_hold_line_breaks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for text, tasks in (('say ""hi"", all', 2), ("two\nlines", 1), ("old\rbreak", 1)):
            folder = new_work_dir(spark, "csv")
            rows = [(i, text.replace('""', '"')) for i in range(2000)]
            frame = spark.createDataFrame(rows, "n int, t string")
            frame.coalesce(1).write.options(header="true", escape='"', quoteAll="true").csv(folder)
            read = sources.read_quoted_csv(spark, folder, "n int, t string")
            assert sorted(map(tuple, read.collect())) == rows
            assert min(read.rdd.getNumPartitions(), 2) == tasks
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
