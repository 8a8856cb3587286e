"""Graph analyses of the membership network and the topic hierarchy."""
