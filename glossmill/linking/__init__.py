"""Entity linking: encyclopedia indexes, mention detection and disambiguation."""
