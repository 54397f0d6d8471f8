import numpy as np

from opinio.llm import recurrent


def test_gradients_are_those_of_the_mean_loss():
    draw = np.random.default_rng(3)
    model = {k: v.astype(np.float64) * 3 for k, v in recurrent.initial().items()}
    # Ids made up for the test: frequent words and rare classes, with repeats.
    words = draw.choice(np.r_[0:40, recurrent.HEAD:recurrent.TOKENS], (5, 4))
    before = np.concatenate([np.full((1, 4), recurrent.TOKENS - 1), words[:-1]])
    grad, _ = recurrent._gradients(model, before, words, np.zeros((4, recurrent.WIDTH)))

    def loss():
        first = np.arange(5) * 5
        return -recurrent.score(model, words.T.ravel(), first).sum() / words.size

    for name, values in model.items():
        for at in np.argsort(-np.abs(grad[name]), axis=None)[[0, 3, 20]]:
            place, step = np.unravel_index(at, values.shape), 1e-3
            kept = values[place]
            values[place] = kept + step
            higher = loss()
            values[place] = kept - step
            lower = loss()
            values[place] = kept
            assert np.isclose((higher - lower) / (2 * step), grad[name][place], rtol=1e-2, atol=1e-5), (name, place)
