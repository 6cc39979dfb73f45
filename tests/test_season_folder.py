"""Season files read from a folder. The files are made up for the tests."""

import os

from seasonscope.operators import cleaning
from seasonscope.plans import season_files
from seasonscope.sources import season_files as sf
from seasonscope.spec import FILE_HEADER, FILES

HEADER = ",".join(FILE_HEADER)


def line(rank, name, points):
    return f"{rank},{name},SF,25,XXX,40,40,30.0," + ",".join([f"{rank}.5"] * 21) + f",{points}"


def write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(end.join(lines) + end)


def test_lines_keep_their_numbers_however_files_are_split(spark, tmp_path):
    files = {"leagues_AB_1999_per_game_per_game.csv": ["", HEADER, *[line(i, f"Zoë {i}", i) for i in range(1, 90)]],
             "leagues_AB_1999_per_game_per_game (1).csv": ["", HEADER, line(1, "Zoë 1", 7)],
             "leagues_AB_2000_50%+x_sheet001.csv": [HEADER, "cut,short"]}
    for name, lines in files.items():
        write(tmp_path / "files", name, lines)
    write(tmp_path / "files" / "leagues_XY_1990_old", "leagues_CD_2001_x.csv", ["in a subfolder, too"])
    write(tmp_path / "files", "leagues_ab_1999_lower.csv", ["another, name"])
    write(tmp_path / "files", "notes.txt", ["leagues_AB_1999_"])
    files["leagues_CD_2001_x.csv"] = ["in a subfolder, too"]
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for size in ("700", before):
            spark.conf.set(setting, size)
            found = sf.read_season_folder(spark, str(tmp_path / "files")).collect()
            assert sorted((r.file_name, r.line_no, r.line) for r in found) == sorted(
                (name, i, text) for name, lines in files.items() for i, text in enumerate(lines, 1))
    finally:
        spark.conf.set(setting, before)


def test_players_of_a_folder_equal_those_of_a_table(spark, tmp_path):
    name, again = "leagues_AB_1999_per_game_per_game.csv", "leagues_AB_1999_per_game_per_game (1).csv"
    files = {name: ["", HEADER, *[line(i, f"P{i}", i) for i in range(1, 9)], "9,short"], again: [HEADER, line(1, "P1*", 0)]}
    for file, lines in files.items():
        write(tmp_path / "files", file, lines, end="\r\n")
    table = spark.createDataFrame([(f, i, text) for f, lines in files.items() for i, text in enumerate(lines, 1)],
                                  "file_name string, line_no int, line string")
    expected = season_files.players_from_lines(sf.tag_season_lines(table))
    found = season_files.build_players_from_folder(spark, str(tmp_path / "files"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) and found.count() == 8


def test_player_seasons_are_chosen_by_short_lines_and_then_parsed(spark):
    # Made up for the test: a traded player, a repeated line with a marker, and a malformed line.
    rest = ",1,1,1.0,2.5" + ",1.0" * 20 + ",7.5"
    texts = ["1,Ann Example,C,20,AAA" + rest, "1,Ann Example*,PG,20,TOT" + rest, "2,Bob Example*,C*,,BBB" + rest,
             "2,Bob Example,C,,BBB" + rest, "3,Cy Example,C,x,BBB" + rest]
    tagged = spark.createDataFrame([("AA", 2000, "f", i, t) for i, t in enumerate(texts)],
                                   "league string, year int, file_name string, line_no int, line string")
    kept = cleaning.preferred_lines(sf.keyed_lines(tagged), FILES)
    assert kept.columns == ["league", "year", "name", "age", "line"]
    rows = {r["name"]: r for r in season_files.clean_panel(tagged).collect()}
    assert {n: (r["position"], r["age"], r["team"], r["mp"], r["fg"], r["pts"]) for n, r in rows.items()} == {
        "Ann Example": ("PG", 20, "TOT", 1.0, 2.5, 7.5), "Bob Example": ("C", None, "BBB", 1.0, 2.5, 7.5)}
