"""Build, validate, publish and explore a catalogue of puzzle-solving videos on Spark."""
