SELECT pkey, ts, channel FROM labelled_events
