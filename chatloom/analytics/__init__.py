"""Analytics on stored chat data: activity, conversations, vocabulary, networks and abuse."""
