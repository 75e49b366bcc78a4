import os
import tempfile

from cumulus.plans import global_panel
from cumulus.sources import text_feeds


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_wide_panel_csv_to_panel(spark):
    folder = tempfile.mkdtemp(prefix="wide-csv-", dir="/tmp")
    # Invented wide feed: a quoted name with a comma, a bad cell and a blank cell.
    path = _write(folder, "wide.csv", "Province/State,Country/Region,Lat,Long,1/30/20,1/31/20,2/1/20\n"
                  ",Alpha,42.0,12.0,1,3,6\n,\"Gamma, South\",36.0,128.0,2,x,\n")
    raw = text_feeds.read_wide_panel_csv(spark, path)
    assert raw.count() == 6
    places = spark.createDataFrame([(1, "A", 41.9, 12.5, "VA"), (3, "C", 36.5, 127.5, "KR")],
                                   "place_id long, name string, lat double, lon double, country_code string")
    continents = spark.createDataFrame([("KR", "AS")], "country_code string, continent_code string")
    panel = global_panel.prepare_panel(raw, places.withColumnRenamed("name", "city"), continents)
    got = sorted((r.country, r.continent, str(r.day), r.new_cases) for r in panel.collect())
    assert got == [
        ("Alpha", "Europa", "2020-01-30", 1), ("Alpha", "Europa", "2020-01-31", 2), ("Alpha", "Europa", "2020-02-01", 3),
        ("Gamma  South", "Asia", "2020-01-30", 2), ("Gamma  South", "Asia", "2020-01-31", 0), ("Gamma  South", "Asia", "2020-02-01", 0),
    ]


def test_gazetteer_and_codes(spark):
    folder = tempfile.mkdtemp(prefix="gazetteer-tsv-", dir="/tmp")
    # Invented gazetteer lines: id, name, ascii name, alternate names, lat, lon, class, code, country.
    tsv = _write(folder, "places.txt", "7\tAville\tAville\tA,B\t41.9\t12.5\tP\tPPL\tVA\n8\tBville\tBville\t\t\t2.3\tP\tPPL\tFR\n")
    places = sorted(map(tuple, text_feeds.read_gazetteer_tsv(spark, tsv).collect()))
    assert places == [(7, "Aville", 41.9, 12.5, "VA"), (8, "Bville", None, 2.3, "FR")]
    csv = _write(folder, "codes.csv", 'NA,Namibia\nKR,"Korea, Republic of"\n')
    codes = sorted(map(tuple, text_feeds.read_country_codes_csv(spark, csv).collect()))
    assert codes == [("KR", "Korea, Republic of"), ("NA", "Namibia")]
