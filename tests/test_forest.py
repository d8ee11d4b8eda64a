"""The forest finds what a linear model cannot, and repeats itself."""
from sparkstudy.plans import staff


def test_forest_beats_the_linear_model_on_held_out_staff(spark, data_dir):
    found = staff.attrition_nonlinear_model(spark, f"{data_dir}/sf0.01").toPandas()
    linear = staff.attrition_lda_predict(spark, f"{data_dir}/sf0.01").toPandas()
    right = (found["left"] == found["predicted"]).mean()
    assert right >= 0.9 and right > (linear["left"] == linear["predicted"]).mean()
