"""Publishing records to a topic and loading the topic into the raw store as a stream."""
