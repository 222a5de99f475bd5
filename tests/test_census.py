from cityscope.operators.align import densify_years
from cityscope.operators.clean import census_counts, clean_census
from cityscope.operators.quality import expect_between, expect_column, expect_not_null, profile, validate


def raw(spark, rows):
    # Made-up census lines as typed into CSV files.
    return spark.createDataFrame([r + ("p.csv",) for r in rows],
                                 "region_code string, year string, population string, source_file string")


def test_clean_census_drops_then_casts(spark):
    rows = [("LON", "2021", "12.7"), ("LON", " 2021", "1,200"), (None, "2021", "5"), ("MAN", "x", None),
            ("lon ", "2021.0", "1e3"), ("BIR", "2020", "12000")]
    got = [tuple(r)[:3] for r in clean_census(raw(spark, rows)).collect()]
    assert got == [("LON", 2021, 12), ("LON", 2021, None), ("lon ", 2021, None), ("BIR", 2020, 12000)]


def test_densify_carries_forward_with_history(spark):
    c = census_counts(clean_census(raw(spark, [("A", "2009", "5000"), ("A", "2012", "7000"), ("A", "2012", "6000"),
                                                ("B", "2013", "9000")])))
    regions = spark.createDataFrame([("A",), ("B",)], "region_code string")
    got = {(r.region_code, r.year): (r.population, r.carried)
           for r in densify_years(c, regions, (2011, 2013), seed_from_history=True).collect()}
    assert got == {("A", 2011): (5000, True), ("A", 2012): (7000, False), ("A", 2013): (7000, True),
                   ("B", 2011): (None, None), ("B", 2012): (None, None), ("B", 2013): (9000, False)}
    plain = {(r.region_code, r.year): r.population for r in densify_years(c, regions, (2011, 2013)).collect()}
    assert plain[("A", 2011)] is None


def test_validation_report(spark):
    df = spark.createDataFrame([(999, 1.0), (1000, None), (20_000_000, 6000.0), (None, 0.0)], "population int, uvi double")
    rules = [expect_column("region_code"), expect_not_null("population"), expect_between("population", 1000, 20_000_000),
             expect_not_null("uvi"), expect_between("uvi", 0, 5000)]
    got = [(r.expectation, r.column, r.success, r.element_count, r.unexpected_count)
           for r in validate(df, rules).collect()]
    assert got == [("expect_column_to_exist", "region_code", False, 4, 0),
                   ("expect_column_values_to_not_be_null", "population", False, 4, 1),
                   ("expect_column_values_to_be_between", "population", False, 4, 1),
                   ("expect_column_values_to_not_be_null", "uvi", False, 4, 1),
                   ("expect_column_values_to_be_between", "uvi", False, 4, 1)]
    prof = profile(df, show=False).collect()
    assert [(r.position, r.column, r.data_type, r.row_count) for r in prof] == [
        (1, "population", "int", 4), (2, "uvi", "double", 4)]
