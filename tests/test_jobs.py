import inspect

from chatpulse.plans import get_job, job_names


def test_every_job_takes_spark_and_a_folder():
    names = job_names()
    assert "band_share" in names and "score_topic_stream" in names
    for name in names:
        params = list(inspect.signature(get_job(name)).parameters)
        assert params[:2] == ["spark", "data_dir"]


def test_unknown_job_is_reported():
    import pytest
    with pytest.raises(KeyError):
        get_job("no_such_job")
