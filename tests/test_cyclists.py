from datetime import date

from keyflow.plans.cyclists import nested_cyclists, stint_days

CYCLISTS = "cyclist_id long, nombre string, altura int, peso float, activo boolean, emails array<string>, strava string"
STINTS = ("stint_id long, cyclist_id long, equipo string, start_year int, start_month int, start_day int, "
          "end_year int, end_month int, end_day int")


def days(*ymd):
    return (date(*ymd) - date(1970, 1, 1)).days


def test_nested_histories(spark):
    # numbered riders and teams, made up for the test
    cyclists = spark.createDataFrame(
        [(5, "rider five", None, 61.5, True, None, None), (6, "rider six", 169, None, None, ["six@test"], "url")], CYCLISTS
    )
    later, earlier = (71, 5, "team b", 2011, 3, 9, 2012, 2, 29), (70, 5, "team a", 2009, 6, 15, 2011, 3, 8)
    impossible, unknown = (72, 5, "team c", 2013, 4, 31, 2013, 6, 1), (73, 44, "team d", 2001, 1, 2, 2001, 1, 3)
    stints = spark.createDataFrame([later, earlier, earlier, impossible, unknown], STINTS)
    rows = {r.cyclist_id: r for r in nested_cyclists(cyclists, stints).collect()}
    assert [(t.equipo, t.fecha_inicio, t.fecha_fin) for t in rows[5].trayectoria] == [
        ("team a", days(2009, 6, 15), days(2011, 3, 8)), ("team b", days(2011, 3, 9), days(2012, 2, 29))
    ]
    assert rows[5].emails == [] and rows[6].trayectoria == [] and rows[6].emails == ["six@test"]
    found = {r.stint_id: (r.fecha_inicio, r.fecha_fin) for r in stint_days(stints).collect()}
    assert found[72] == (None, days(2013, 6, 1)) and len(found) == 4
