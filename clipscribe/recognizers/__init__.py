"""Speech recognizer protocols, a hosted API client and a fake recognizer for testing."""
