"""Count-based language models that train on a corpus and score each of its documents."""
