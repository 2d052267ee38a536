from chargelens.cli import main

raise SystemExit(main())
