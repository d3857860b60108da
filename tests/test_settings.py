from datetime import date

import pytest

from holdfast.settings import FeatureSettings, RandomForest, Logistic, Settings


def test_from_dict_overrides_only_specified_keys():
    settings = Settings.from_dict(
        {
            "features": {"as_of": "2025-07-16", "recent_days": 7},
            "training": {"learners": {"forest": {"trees": 5}, "logistic": {}}},
            "outreach": {"cost_per_outreach": 12.5},
        }
    )
    assert settings.features == FeatureSettings(as_of=date(2025, 7, 16), recent_days=7)
    assert settings.training.learners == (RandomForest(trees=5), Logistic())
    assert settings.outreach.cost_per_outreach == 12.5
    assert settings.evaluation == Settings().evaluation


@pytest.mark.parametrize(
    "sections",
    [
        {"feature": {}},
        {"features": {"categories": {"food": "diet"}}},
        {"features": {"categories": {"food": [""]}}},
        {"features": {"categories": {"total": ["diet"]}}},
        {"features": {"conditions": {"type.2": "E11.9"}}},
        {"training": {"learners": {"svm": {}}}},
        {"training": {"learners": {}}},
        {"training": {"learners": {"logistic": {"penalty": 0}}}},
        {"training": {"test_fraction": 1}},
        {"training": {"folds": 1}},
        {"evaluation": {"objective": "accuracy"}},
        {"outreach": {"fixed_size": -1}},
    ],
)
def test_rejects_invalid_settings(sections):
    with pytest.raises(ValueError):
        Settings.from_dict(sections)


def test_counting_rules_ignore_as_of_date():
    rules = FeatureSettings().counting_rules
    assert FeatureSettings(as_of=date(2020, 1, 1)).counting_rules == rules
    assert FeatureSettings(recent_days=7).counting_rules != rules
