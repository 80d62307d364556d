import math

from incidentlab.operators import regression


def test_least_squares(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "x double, label double")
    model = regression.fit_least_squares(df, ["x"], "label")
    assert math.isclose(model.coefficients[0], 1.2, rel_tol=1e-9)
    assert math.isclose(model.intercept, 0.7, rel_tol=1e-9)
    scored = regression.predict(model, df, ["x"])
    err = regression.rmse(scored).first()
    assert err.documents == 4 and math.isclose(err.rmse, 0.670820, rel_tol=1e-5)
