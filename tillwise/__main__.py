from tillwise.cli import main

raise SystemExit(main())
