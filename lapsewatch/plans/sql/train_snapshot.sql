SELECT * EXCLUDE (split_name) FROM $labelled_snapshots WHERE split_name = 'train'
